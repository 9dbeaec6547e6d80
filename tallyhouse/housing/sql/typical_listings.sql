SELECT * FROM {all_listings} SEMI JOIN {trim_outliers} USING (id)
