-- requires: _wb_lines
SELECT CAST(row_number() OVER (ORDER BY lines DESC, gl_account ASC) AS INTEGER) AS rank, gl_account, lines
FROM (SELECT gl_account, COUNT(*) AS lines FROM _wb_lines WHERE gl_account IS NOT NULL GROUP BY gl_account)
QUALIFY rank <= 20
