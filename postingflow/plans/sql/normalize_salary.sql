SELECT msg_id, area, salary, salary_min, salary_max, rejected FROM salaried
