"""Buyer enquiry jobs, based on sales in the twelve calendar months before each enquiry.

To avoid joining every enquiry to all of its candidate sales, jobs summarise the sales once per
enquiry month and look up each enquiry in the result.
"""
