SELECT object_id, status, record_count, bad_records, first_bad_record FROM price_files
