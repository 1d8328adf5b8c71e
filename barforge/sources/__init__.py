"""Reading and writing: the input tables, Bronze/Silver/Gold storage, the raw
zone of landed payloads, the CSV extract and the quote-fetch data source."""
