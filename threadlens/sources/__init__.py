"""Reading and writing the lake: bronze text pages, silver and gold tables, exports."""
