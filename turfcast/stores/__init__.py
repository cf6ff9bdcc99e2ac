"""Result and feature stores, updated incrementally from a change feed."""
