"""Sales analytics on Spark for territory investment, product strategy and customer targeting."""

from salesvane.sources.schemas import SchemaError
from salesvane.sources.tables import SalesTables

__all__ = ["SalesTables", "SchemaError"]
