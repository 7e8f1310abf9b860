SELECT DISTINCT * FROM $silver_merge
