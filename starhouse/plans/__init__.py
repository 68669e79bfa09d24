"""Warehouse jobs and analyses, built from the operators."""
