"""Prepare text corpora for training language models: filter, deduplicate, score, tokenize, pack and archive.

Operators take documents as DataFrames with an integer `doc_id` and a string `text`, and pages with
`page_id`, `url` and `html`. Unless documented otherwise:

- null text is treated as an empty string, and null ids sort last;
- rows with the same id and text produce the same results;
- empty input produces empty output;
- extra columns never affect results, and are overwritten by output columns of the same name.

Nothing else in the library depends on this package.
"""
