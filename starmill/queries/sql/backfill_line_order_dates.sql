-- The lines with their order date added.
-- uses: dated_lines
SELECT * FROM dated_lines
