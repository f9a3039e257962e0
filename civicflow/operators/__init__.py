"""Whole-table operators: parsing, validity rules, ordered de-duplication and labelling."""
