-- Each principal and target with each covering entry that the principal holds.
-- uses: holdings, covering_entries
SELECT * FROM holdings JOIN covering_entries USING (holder)
