-- with: judged_lines
SELECT file_name, status, line FROM judged_lines WHERE status IN ('wrong_width', 'bad_value')
