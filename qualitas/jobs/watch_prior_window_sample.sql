-- Item 9's sample over its window moved back one day: 20240314.
select gmv from merchant_daily where dt between '20240314' and '20240314'
