-- uses: itemised_charges
-- swaps: resolve_owner for owner_of_last_resort, billable_lines for billable_lines_after_cleaning
SELECT * FROM itemised_charges
