SELECT * FROM rerun(parsed_lines, file_headers, lenient_file_headers) WHERE accepted
