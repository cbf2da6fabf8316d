SELECT country, rnk, tag, cnt FROM tally_leaders
