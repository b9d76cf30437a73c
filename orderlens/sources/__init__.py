"""Readers for the order table, extract lines, delivered-file list and delivered CSV files."""
