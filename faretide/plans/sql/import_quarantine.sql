SELECT source, file_name, line_no, line_text, problem FROM judged_lines WHERE problem IS NOT NULL
