"""Table operators of the price and click jobs; each is DataFrame in, DataFrame out."""
