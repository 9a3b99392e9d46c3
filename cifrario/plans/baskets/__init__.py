"""The basic food basket and total basket, which define the extreme poverty and poverty lines."""
