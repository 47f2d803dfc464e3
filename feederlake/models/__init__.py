"""Models for interconnection cost, cancellation risk, circuit clustering and saturation."""
