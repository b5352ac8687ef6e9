"""Jobs that turn raw crawled text into training data: filters, near duplicates, mixing, packing, archives."""
