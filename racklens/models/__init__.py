"""Models trained on the catalog: price, garment fit, segmentation and markdown risk."""
