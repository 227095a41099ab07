SELECT * FROM gender_report
