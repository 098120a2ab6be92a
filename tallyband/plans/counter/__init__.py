"""Point-of-sale slips: weighed goods, meal bills and cash payments."""
