-- Steps with an output file, per server and folder (the path before its last backslash or slash).
SELECT server, regexp_extract(output_file_name, '^(.*)[\\/][^\\/]*$', 1) AS folder,
    count(*) AS steps, count(DISTINCT job_id) AS jobs
FROM job_steps
WHERE length(trim(output_file_name)) > 0
GROUP BY 1, 2
