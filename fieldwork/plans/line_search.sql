SELECT line_id, file_name, line_no, line FROM text_lines WHERE contains(line, 'tion')
