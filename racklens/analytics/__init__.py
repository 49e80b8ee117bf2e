"""Reports on prices, assortment, materials and data quality."""
