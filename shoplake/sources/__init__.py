"""Reading and writing the lake, the shop tables, API pages and exports."""
