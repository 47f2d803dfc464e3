{{feeds_from_files}}
SELECT * FROM ({{gold_circuit}})
