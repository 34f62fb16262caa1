FROM scorecard
