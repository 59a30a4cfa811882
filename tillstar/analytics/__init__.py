"""Reports over a published star schema."""
