"""DataFrame-to-DataFrame transformations. Amounts remain exact decimals throughout."""
