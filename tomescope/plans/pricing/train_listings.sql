-- uses: price_feature_sets
SELECT * FROM price_feature_sets WHERE split = 'train'
