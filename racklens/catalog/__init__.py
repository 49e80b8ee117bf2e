"""Build catalog snapshots from detail rows and maintain the tables derived from them."""
