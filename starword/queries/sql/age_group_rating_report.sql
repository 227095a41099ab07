SELECT * FROM age_group_report
