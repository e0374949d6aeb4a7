"""Readers that turn raw files and stored tables into DataFrames."""
