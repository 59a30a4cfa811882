"""Entity resolution for products and retailers with different ids and spellings."""
