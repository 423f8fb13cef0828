"""Models for asking prices, price cut risk, market segments and deal volume."""
