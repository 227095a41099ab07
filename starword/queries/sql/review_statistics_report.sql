SELECT * FROM statistics_report
