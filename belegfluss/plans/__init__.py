"""End-to-end flows and the table-folder jobs that run them."""
