"""The cricket pipeline: raw, clean and consumption layers and the reports built on them."""
