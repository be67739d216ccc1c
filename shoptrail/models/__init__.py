"""Models trained on visitor and ad-click behaviour."""
