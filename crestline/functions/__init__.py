"""Column expressions: money, dates, price predicates, labels and text extraction."""
