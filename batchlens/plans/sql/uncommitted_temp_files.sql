-- Files under _temporary folders per write target.
SELECT substr(path, 1, strpos(path, '/_temporary/') - 1) AS target_folder, count(*) AS files,
       sum(length)::BIGINT AS total_bytes, min(modification_time) AS first_modified, max(modification_time) AS last_modified
FROM storage_files WHERE contains(path, '/_temporary/') GROUP BY 1
