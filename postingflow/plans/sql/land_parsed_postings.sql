SELECT msg_id, kafka_partition, kafka_offset, ts, job_name, company_name, degree, company_size, area, job_type, salary, exp, time, url FROM postings
