"""Daily activity sequences and the models that consume them."""
