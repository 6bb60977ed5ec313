"""Card catalog business logic, as DataFrame transformations built on the generic operators."""
