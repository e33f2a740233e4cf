"""Seeded generators of customers, products and dirty order feeds, for load tests of any size."""
