SELECT * FROM leaders_report
