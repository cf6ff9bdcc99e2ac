"""DataFrame transformations. Input tables may contain duplicate rows, which are counted once."""
