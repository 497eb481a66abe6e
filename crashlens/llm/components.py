"""Connected components and saved copies, as the operators of this package use them."""

from crashlens.operators.components import connected_components
from crashlens.session import saved

__all__ = ["connected_components", "saved"]
