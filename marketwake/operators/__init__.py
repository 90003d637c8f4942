"""Pure DataFrame transformations. Reading feeds and writing tables is handled by `plans` and `streaming`."""
