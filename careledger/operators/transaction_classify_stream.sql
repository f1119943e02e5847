-- requires: invoice_line_accounts
SELECT * FROM invoice_line_accounts
