"""Tables, codebooks, fixed-width decoding and the ingestion jobs."""
