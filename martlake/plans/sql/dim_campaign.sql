-- dim_campaign
-- uses: _star
SELECT row_number() OVER (ORDER BY campaign_id) AS campaign_sk, * FROM (
    SELECT DISTINCT campaign_id, campaign_name, channel, campaign_type, start_date, end_date FROM marketing_campaigns)
