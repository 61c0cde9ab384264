SELECT source_date, datetime_of_processing FROM process_ledger
