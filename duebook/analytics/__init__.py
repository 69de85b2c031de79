"""Customer, payment and policy portfolio analytics on the master table.

Rows are reduced to one per day, due date or month before any window function is applied. Window
partition size is therefore bounded by the date range, however many records a customer or region has.
"""
