"""Transaction enrichment, the four fraud rules and the reports built from them."""
