-- uses: price_feature_panel
SELECT * FROM price_feature_panel WHERE ticker = 'ZZIDX XA'
