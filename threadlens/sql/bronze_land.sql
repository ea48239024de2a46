-- Landed lines read back from their date folders: the same lines.
SELECT extract_date, file_name, line_no, line FROM page_lines
