"""Feature preprocessing, the three-model voting ensemble, and experiments on its learning behavior."""
