"""Connected components, as the corpus tools use them."""

from roadflow.operators.components import connected_components

__all__ = ["connected_components"]
