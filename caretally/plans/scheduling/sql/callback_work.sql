SELECT * FROM {{working_hours_report}} WHERE work_type = 'Callback'
