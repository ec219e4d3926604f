SELECT bucket_name, "Date", AMZN, GOOGL, MSFT FROM accepted_prices
