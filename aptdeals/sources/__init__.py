"""Reading the landed tables, parsing XML responses and fetching them."""
