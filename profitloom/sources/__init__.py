"""Input readers for stored tables, landed API pages, spreadsheets and ad report files."""
